(regexp_full_match(raw_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast(trim(raw_value) AS DOUBLE)))
