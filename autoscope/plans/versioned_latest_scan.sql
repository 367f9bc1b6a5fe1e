-- Newest cell of each (DATE, VIN, CARTYPE) with '20260320' <= DATE < '20260410' (a deleted newest cell gives null).
SELECT "DATE", "VIN", "CARTYPE", arg_max({'d': "DATA"}, version).d AS "DATA", max(version) AS version
FROM vehicle_cells WHERE "DATE" >= '20260320' AND "DATE" < '20260410'
GROUP BY 1, 2, 3
