-- Each shipment's lowest-key link and its consol, if that exists.
SELECT s.JS_PK, ln.JN_PK, k.JK_PK
FROM job_shipment s
LEFT JOIN (SELECT * FROM job_con_ship_link QUALIFY row_number() OVER (PARTITION BY JN_JS ORDER BY JN_PK) = 1) ln
    ON ln.JN_JS = s.JS_PK
LEFT JOIN job_consol k ON k.JK_PK = ln.JN_JK
