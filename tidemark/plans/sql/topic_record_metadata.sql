-- Raw records as key, value and topic position.
SELECT record_id, CAST(NULL AS VARCHAR) AS key, line AS value,
       {'offset': log_offset, 'topic': 'ods_base_log', 'partition': log_partition} AS metadata
FROM app_log
