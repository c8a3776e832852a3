-- Delays of all consol legs per carrier and pair of countries.
WITH owners AS (
    SELECT a.OA_PK AS OA_PK, OH_Code FROM (SELECT OH_Code, unnest(addresses) AS a FROM org_header)
), legs AS (
    SELECT JK_OA_ShippingLineAddress AS address, unnest(legs) AS l FROM job_consol
), delays AS (
    SELECT o.OH_Code AS carrier, upper(left(l.JW_RL_NKLoadPort, 2)) AS load_country, upper(left(l.JW_RL_NKDiscPort, 2)) AS discharge_country,
        (epoch_us(l.JW_ATD) - epoch_us(l.JW_ETD)) / 3.6e9 AS departure, (epoch_us(l.JW_ATA) - epoch_us(l.JW_ETA)) / 3.6e9 AS arrival
    FROM legs LEFT JOIN owners o ON legs.address = o.OA_PK
)
SELECT carrier, load_country, discharge_country, count(*) AS leg_count,
    count(departure) AS departed_count, count(*) FILTER (WHERE departure > 0) AS late_departures, avg(departure) AS mean_departure_delay,
    count(arrival) AS arrived_count, count(*) FILTER (WHERE arrival > 0) AS late_arrivals, avg(arrival) AS mean_arrival_delay
FROM delays GROUP BY ALL
