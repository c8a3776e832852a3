-- Organisation codes behind three consol address references.
WITH agent AS (
    SELECT a.OA_PK AS OA_PK, o.OH_Code AS OH_Code
    FROM (SELECT OH_PK, unnest(addresses) AS a FROM org_header) x JOIN org_header o ON o.OH_PK = x.OH_PK
)
SELECT k.JK_PK, ra.OH_Code AS ReceivingAgentCode, sa.OH_Code AS SendingAgentCode, ca.OH_Code AS CarrierCode
FROM job_consol k
LEFT JOIN agent ra ON k.JK_OA_ReceivingForwarderAddress = ra.OA_PK
LEFT JOIN agent sa ON k.JK_OA_SendingForwarderAddress = sa.OA_PK
LEFT JOIN agent ca ON k.JK_OA_ShippingLineAddress = ca.OA_PK
