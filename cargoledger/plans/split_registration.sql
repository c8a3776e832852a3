-- Registration numbers cut at the first pipe.
SELECT k.OK_PK AS OK_PK,
    CASE WHEN strpos(k.OK_CustomsRegNo, '|') > 0 THEN substr(k.OK_CustomsRegNo, strpos(k.OK_CustomsRegNo, '|') + 1) ELSE k.OK_CustomsRegNo END AS AfterPipe,
    CASE WHEN strpos(k.OK_CustomsRegNo, '|') > 0 THEN substr(k.OK_CustomsRegNo, 1, strpos(k.OK_CustomsRegNo, '|') - 1) ELSE k.OK_CustomsRegNo END AS BeforePipe
FROM (SELECT unnest(cus_codes) AS k FROM org_header)
