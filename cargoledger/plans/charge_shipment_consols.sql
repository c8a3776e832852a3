WITH charges AS (SELECT * FROM job_charge QUALIFY row_number() OVER (PARTITION BY JR_PK) = 1)
-- Each charge with every consol link of its job's shipment.
SELECT c.JR_PK, s.JS_PK, ln.JN_PK, k.JK_PK
FROM charges c
JOIN job_header j ON c.JR_JH = j.JH_PK
JOIN job_shipment s ON j.JH_ParentID = s.JS_PK
LEFT JOIN job_con_ship_link ln ON ln.JN_JS = s.JS_PK
LEFT JOIN job_consol k ON k.JK_PK = ln.JN_JK
