SELECT *, coalesce(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], ''), '') AS title
FROM (SELECT *, regexp_extract_all(supplier_name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') AS runs FROM suppliers)
