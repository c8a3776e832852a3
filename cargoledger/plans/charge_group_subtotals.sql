WITH charges AS (SELECT * FROM job_charge QUALIFY row_number() OVER (PARTITION BY JR_PK) = 1),
chg AS (
    SELECT charge.AC_PK AS AC_PK, charge.AC_Code AS AC_Code, charge.AC_ChargeGroup AS AC_ChargeGroup FROM ref_code
    WHERE upper(rtrim(kind)) = 'CHARGE' AND charge.AC_PK IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY charge.AC_PK
                               ORDER BY charge.AC_Code NULLS LAST, charge.AC_ChargeGroup NULLS LAST) = 1
),
rows AS (
    SELECT c.*, s.JS_PK, ln.JN_PK, k.JK_PK, upper(rtrim(chg.AC_ChargeGroup)) AS ChargeGroup
    FROM charges c
    JOIN job_header j ON c.JR_JH = j.JH_PK
    JOIN job_shipment s ON j.JH_ParentID = s.JS_PK
    LEFT JOIN job_con_ship_link ln ON ln.JN_JS = s.JS_PK
    LEFT JOIN job_consol k ON k.JK_PK = ln.JN_JK
    LEFT JOIN chg ON c.JR_AC = chg.AC_PK
)
-- Cost subtotal (home-currency OS cost) and sell subtotal per shipment and charge group.
SELECT JS_PK, ChargeGroup,
    CAST(sum(CASE WHEN upper(rtrim(JR_RX_NKCostCurrency)) = 'JPY' THEN coalesce(JR_OSCostAmt, 0) ELSE 0 END) AS DECIMAL(29, 4)) AS CostSubTotal,
    CAST(sum(coalesce(JR_LocalSellAmt, 0)) AS DECIMAL(29, 4)) AS SellSubTotal
FROM rows GROUP BY JS_PK, ChargeGroup
