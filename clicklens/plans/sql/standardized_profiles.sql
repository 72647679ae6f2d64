WITH enriched AS (
  SELECT article_id, session_id, age_seconds, referrer, clicked_at,
         CAST(year(click_date) AS INTEGER) AS year,
         CAST(month(click_date) AS INTEGER) AS month,
         CAST(day(click_date) AS INTEGER) AS day,
         CASE WHEN click_hour IS NULL THEN NULL
              WHEN click_hour = 0 THEN 'Night'
              WHEN click_hour < 12 THEN 'Morning'
              WHEN click_hour < 16 THEN 'AfterNoon'
              WHEN click_hour < 20 THEN 'Evening'
              ELSE 'Night' END AS daypart,
         CAST(channel = 'direct' AS INTEGER) AS is_direct,
         CAST(channel = 'internal' AS INTEGER) AS is_internal,
         CAST(channel = 'facebook' AS INTEGER) AS is_facebook,
         CAST(channel = 'external' AS INTEGER) AS is_external,
         channel
  FROM (
    SELECT c.article_id, c.session_id, c.age_seconds, c.referrer,
           a.published_at + c.age_seconds AS clicked_at,
           DATE '1970-01-01' + CAST(floor((a.published_at + c.age_seconds) / 86400.0) AS INTEGER) AS click_date,
           CAST(floor(((a.published_at + c.age_seconds)
                       - floor((a.published_at + c.age_seconds) / 86400.0) * 86400) / 3600.0) AS INTEGER) AS click_hour,
           CASE WHEN contains(c.referrer, 'www.nordavis.example') THEN 'internal'
              WHEN c.referrer = '.' THEN 'direct'
              WHEN contains(c.referrer, 'facebook') THEN 'facebook'
              ELSE 'external' END AS channel
    FROM click_log c JOIN article_reads a ON a.article_id = c.article_id
  ) t
), profiles AS (
  SELECT session_id, count(*) AS total_views,
         CAST(sum(is_facebook) AS BIGINT) AS facebook, CAST(sum(is_direct) AS BIGINT) AS direct,
         CAST(sum(is_internal) AS BIGINT) AS internal, CAST(sum(is_external) AS BIGINT) AS external
  FROM enriched GROUP BY session_id
), stats AS (
  SELECT avg(CAST(total_views AS DOUBLE)) AS m_total_views, coalesce(stddev_samp(CAST(total_views AS DOUBLE)), 0) AS s_total_views, avg(CAST(facebook AS DOUBLE)) AS m_facebook, coalesce(stddev_samp(CAST(facebook AS DOUBLE)), 0) AS s_facebook, avg(CAST(direct AS DOUBLE)) AS m_direct, coalesce(stddev_samp(CAST(direct AS DOUBLE)), 0) AS s_direct, avg(CAST(internal AS DOUBLE)) AS m_internal, coalesce(stddev_samp(CAST(internal AS DOUBLE)), 0) AS s_internal, avg(CAST(external AS DOUBLE)) AS m_external, coalesce(stddev_samp(CAST(external AS DOUBLE)), 0) AS s_external FROM profiles
)
SELECT p.session_id,
       CASE WHEN s.s_total_views > 0 THEN (p.total_views - s.m_total_views) / s.s_total_views ELSE 0.0 END AS total_views,
       CASE WHEN s.s_facebook > 0 THEN (p.facebook - s.m_facebook) / s.s_facebook ELSE 0.0 END AS facebook,
       CASE WHEN s.s_direct > 0 THEN (p.direct - s.m_direct) / s.s_direct ELSE 0.0 END AS direct,
       CASE WHEN s.s_internal > 0 THEN (p.internal - s.m_internal) / s.s_internal ELSE 0.0 END AS internal,
       CASE WHEN s.s_external > 0 THEN (p.external - s.m_external) / s.s_external ELSE 0.0 END AS external
FROM profiles p CROSS JOIN stats s
