-- Raw time text, parsed UTC time and whether it could be read.
SELECT raw_datetime AS raw, ts, ts IS NOT NULL AS ok FROM flat_events
