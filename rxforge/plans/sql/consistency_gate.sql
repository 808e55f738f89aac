-- uses: orphan_key_values
SELECT count(*) = 0 AS consistent, count(*) AS failing_values,
       coalesce(sum(child_rows), 0)::BIGINT AS failing_rows
FROM orphan_key_values WHERE fails_gate
