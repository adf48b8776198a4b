-- windowslogin messages read into the logon fields; anything that is not a JSON
-- object keeps its raw value in _corrupt_record.
SELECT kafka_partition, kafka_offset,
       json_extract_string(j, '$.collecttime') AS collecttime,
       json_extract_string(j, '$.loginresult') AS loginresult,
       json_extract_string(j, '$.statuscode') AS statuscode,
       json_extract_string(j, '$.srcip') AS srcip,
       json_extract_string(j, '$.destip') AS destip,
       json_extract_string(j, '$.srccountrycode') AS srccountrycode,
       json_extract_string(j, '$.srccountry') AS srccountry,
       json_extract_string(j, '$.srccity') AS srccity,
       json_extract_string(j, '$.destcountrycode') AS destcountrycode,
       json_extract_string(j, '$.destcountry') AS destcountry,
       json_extract_string(j, '$.destcity') AS destcity,
       TRY_CAST(json_extract_string(j, '$.srclatitude') AS DOUBLE) AS srclatitude,
       TRY_CAST(json_extract_string(j, '$.srclongitude') AS DOUBLE) AS srclongitude,
       TRY_CAST(json_extract_string(j, '$.destlatitude') AS DOUBLE) AS destlatitude,
       TRY_CAST(json_extract_string(j, '$.destlongitude') AS DOUBLE) AS destlongitude,
       json_extract_string(j, '$.collectequpip') AS collectequpip,
       json_extract_string(j, '$.collectequp') AS collectequp,
       json_extract_string(j, '$.destequp') AS destequp,
       CASE WHEN j IS NULL THEN value END AS _corrupt_record
FROM (SELECT *, CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value) = 'OBJECT' THEN value END) END AS j FROM topic_messages WHERE topic = 'windowslogin')
