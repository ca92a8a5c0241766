-- Name tokens without the single-letter JVM type codes.
SELECT record_id,
       list_filter(regexp_split_to_array(lower(coalesce(long_name, '')), '[./();$<>]'),
                   lambda t: t <> '' AND NOT list_contains(['v', 'l', 'z', 's', 'i', 'd', 'f', 'e', 'j'], lower(t))) AS long_name_tokens,
       list_filter(regexp_split_to_array(lower(coalesce(parent, '')), '[./();$<>]'),
                   lambda t: t <> '' AND NOT list_contains(['v', 'l', 'z', 's', 'i', 'd', 'f', 'e', 'j'], lower(t))) AS parent_tokens
FROM (SELECT DISTINCT * FROM method_metrics)
