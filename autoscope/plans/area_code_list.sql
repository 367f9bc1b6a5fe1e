-- Area codes of the stored list: lines trimmed of white space, empty lines dropped, distinct.
SELECT DISTINCT c AS adcode FROM (SELECT regexp_replace(adcode, '^\s+|\s+$', '', 'g') AS c FROM area_codes) x
WHERE c IS NOT NULL AND c <> ''
