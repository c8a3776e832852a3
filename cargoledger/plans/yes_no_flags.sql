-- Shipment and single-consol flags as Y or N.
SELECT s.JS_PK,
    CASE WHEN s.JS_IsCFSRegistered THEN 'Y' ELSE 'N' END AS ShipmentIsCFSRegistered,
    CASE WHEN s.JS_IsForwardRegistered THEN 'Y' ELSE 'N' END AS ShipmentIsForwardRegistered,
    CASE WHEN s.JS_IsBooking THEN 'Y' ELSE 'N' END AS ShipmentIsBooking,
    CASE WHEN k.JK_IsForwarding THEN 'Y' ELSE 'N' END AS ConsolIsForwarding,
    CASE WHEN k.JK_IsCFS THEN 'Y' ELSE 'N' END AS ConsolIsCFS
FROM job_shipment s
LEFT JOIN (SELECT * FROM job_con_ship_link QUALIFY row_number() OVER (PARTITION BY JN_JS ORDER BY JN_PK) = 1) ln
    ON ln.JN_JS = s.JS_PK
LEFT JOIN job_consol k ON k.JK_PK = ln.JN_JK
