-- Product-limit estimate per channel, each day's share recomputed from all documents.
WITH receipts AS (
    SELECT DISTINCT ON (AI_AH) AI_AH, AI_ReceivedDate::DATE AS received, upper(rtrim(AI_Channel)) AS channel
    FROM acc_document_intake WHERE AI_ReceivedDate::DATE <= DATE '2024-12-31' ORDER BY AI_AH, AI_ReceivedDate::DATE, AI_PK
), docs AS (
    SELECT channel, coalesce(AH_PostDate::DATE <= DATE '2024-12-31', false) AS done,
        CAST(greatest(0, CASE WHEN AH_PostDate::DATE <= DATE '2024-12-31' THEN AH_PostDate::DATE ELSE DATE '2024-12-31' END - received) AS INTEGER) AS days
    FROM receipts JOIN acc_transaction_header ON AI_AH = AH_PK
), steps AS (
    SELECT p.channel, p.days, count(*) AS at_risk, count(*) FILTER (WHERE d.done AND d.days = p.days) AS posted
    FROM (SELECT DISTINCT channel, days FROM docs WHERE done) p JOIN docs d ON d.channel IS NOT DISTINCT FROM p.channel AND d.days >= p.days
    GROUP BY ALL
)
SELECT channel, days, at_risk, posted, product(1 - posted / at_risk) OVER (PARTITION BY channel ORDER BY days) AS open_share FROM steps
