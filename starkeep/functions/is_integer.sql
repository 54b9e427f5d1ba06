(regexp_full_match(raw_value, ' *[+-]?[0-9]+(\.0)? *')
    AND try_cast(split_part(trim(raw_value), '.', 1) AS BIGINT) IS NOT NULL)
