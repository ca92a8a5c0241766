-- Lower-cased name tokens split at . / ( ) ; $ < >, empty tokens dropped.
SELECT record_id,
       list_filter(regexp_split_to_array(lower(coalesce(long_name, '')), '[./();$<>]'), lambda t: t <> '') AS long_name_tokens,
       list_filter(regexp_split_to_array(lower(coalesce(parent, '')), '[./();$<>]'), lambda t: t <> '') AS parent_tokens
FROM (SELECT DISTINCT * FROM method_metrics)
