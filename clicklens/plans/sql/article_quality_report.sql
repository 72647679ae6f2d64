WITH a AS (
  SELECT *, count(*) OVER (PARTITION BY article_id) AS id_rows FROM article_reads
), totals AS (
  SELECT CAST(count(*) FILTER (WHERE id_rows > 1) AS BIGINT) AS repeated_id,
         CAST(count(*) FILTER (WHERE article_id IS NULL OR url IS NULL OR avg_views IS NULL
              OR total_views IS NULL OR direct_views IS NULL OR internal_views IS NULL
              OR facebook_views IS NULL OR external_views IS NULL OR section IS NULL
              OR published_at IS NULL) AS BIGINT) AS null_field,
         CAST(count(*) FILTER (WHERE total_views IS NOT NULL AND direct_views IS NOT NULL
              AND internal_views IS NOT NULL AND facebook_views IS NOT NULL AND external_views IS NOT NULL
              AND CAST(direct_views AS BIGINT) + internal_views + facebook_views + external_views <> total_views)
              AS BIGINT) AS counters_mismatch,
         CAST(count(*) FILTER (WHERE section = '') AS BIGINT) AS empty_section,
         CAST(count(*) FILTER (WHERE section = 'nordavis/404') AS BIGINT) AS not_live,
         CAST(count(*) FILTER (WHERE published_at IS NULL) AS BIGINT) AS null_published_at
  FROM a
)
SELECT 'repeated_id' AS rule, repeated_id AS rows FROM totals
UNION ALL SELECT 'null_field', null_field FROM totals
UNION ALL SELECT 'counters_mismatch', counters_mismatch FROM totals
UNION ALL SELECT 'empty_section', empty_section FROM totals
UNION ALL SELECT 'not_live', not_live FROM totals
UNION ALL SELECT 'null_published_at', null_published_at FROM totals
