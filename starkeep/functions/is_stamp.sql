(regexp_full_match(raw_value, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})? *')
    AND trim(raw_value) >= '0001'
    AND starts_with(trim(raw_value), strftime(try_cast(trim(raw_value) AS TIMESTAMP), '%x %X')))
