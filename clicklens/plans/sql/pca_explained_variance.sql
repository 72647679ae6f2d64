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
),
profiles AS (
  SELECT session_id, count(*) AS total_views,
         CAST(sum(is_facebook) AS BIGINT) AS facebook, CAST(sum(is_direct) AS BIGINT) AS direct,
         CAST(sum(is_internal) AS BIGINT) AS internal, CAST(sum(is_external) AS BIGINT) AS external
  FROM enriched GROUP BY session_id
),
zs AS (SELECT avg(CAST(total_views AS DOUBLE)) AS m_total_views, coalesce(stddev_samp(CAST(total_views AS DOUBLE)), 0) AS s_total_views, avg(CAST(facebook AS DOUBLE)) AS m_facebook, coalesce(stddev_samp(CAST(facebook AS DOUBLE)), 0) AS s_facebook, avg(CAST(direct AS DOUBLE)) AS m_direct, coalesce(stddev_samp(CAST(direct AS DOUBLE)), 0) AS s_direct, avg(CAST(internal AS DOUBLE)) AS m_internal, coalesce(stddev_samp(CAST(internal AS DOUBLE)), 0) AS s_internal, avg(CAST(external AS DOUBLE)) AS m_external, coalesce(stddev_samp(CAST(external AS DOUBLE)), 0) AS s_external FROM profiles),
zp AS (
  SELECT p.session_id,
         CASE WHEN s.s_total_views > 0 THEN (CAST(p.total_views AS DOUBLE) - s.m_total_views) / s.s_total_views ELSE 0.0 END AS total_views,
         CASE WHEN s.s_facebook > 0 THEN (CAST(p.facebook AS DOUBLE) - s.m_facebook) / s.s_facebook ELSE 0.0 END AS facebook,
         CASE WHEN s.s_direct > 0 THEN (CAST(p.direct AS DOUBLE) - s.m_direct) / s.s_direct ELSE 0.0 END AS direct,
         CASE WHEN s.s_internal > 0 THEN (CAST(p.internal AS DOUBLE) - s.m_internal) / s.s_internal ELSE 0.0 END AS internal,
         CASE WHEN s.s_external > 0 THEN (CAST(p.external AS DOUBLE) - s.m_external) / s.s_external ELSE 0.0 END AS external
  FROM profiles p CROSS JOIN zs s
),
cov_row AS (SELECT coalesce(covar_samp(total_views, total_views), 0) AS c_0_0, coalesce(covar_samp(total_views, facebook), 0) AS c_0_1, coalesce(covar_samp(total_views, direct), 0) AS c_0_2, coalesce(covar_samp(total_views, internal), 0) AS c_0_3, coalesce(covar_samp(total_views, external), 0) AS c_0_4, coalesce(covar_samp(facebook, total_views), 0) AS c_1_0, coalesce(covar_samp(facebook, facebook), 0) AS c_1_1, coalesce(covar_samp(facebook, direct), 0) AS c_1_2, coalesce(covar_samp(facebook, internal), 0) AS c_1_3, coalesce(covar_samp(facebook, external), 0) AS c_1_4, coalesce(covar_samp(direct, total_views), 0) AS c_2_0, coalesce(covar_samp(direct, facebook), 0) AS c_2_1, coalesce(covar_samp(direct, direct), 0) AS c_2_2, coalesce(covar_samp(direct, internal), 0) AS c_2_3, coalesce(covar_samp(direct, external), 0) AS c_2_4, coalesce(covar_samp(internal, total_views), 0) AS c_3_0, coalesce(covar_samp(internal, facebook), 0) AS c_3_1, coalesce(covar_samp(internal, direct), 0) AS c_3_2, coalesce(covar_samp(internal, internal), 0) AS c_3_3, coalesce(covar_samp(internal, external), 0) AS c_3_4, coalesce(covar_samp(external, total_views), 0) AS c_4_0, coalesce(covar_samp(external, facebook), 0) AS c_4_1, coalesce(covar_samp(external, direct), 0) AS c_4_2, coalesce(covar_samp(external, internal), 0) AS c_4_3, coalesce(covar_samp(external, external), 0) AS c_4_4 FROM zp),
d0 AS (SELECT 0 AS i, 0 AS j, c_0_0 AS v FROM cov_row
  UNION ALL SELECT 0 AS i, 1 AS j, c_0_1 AS v FROM cov_row
  UNION ALL SELECT 0 AS i, 2 AS j, c_0_2 AS v FROM cov_row
  UNION ALL SELECT 0 AS i, 3 AS j, c_0_3 AS v FROM cov_row
  UNION ALL SELECT 0 AS i, 4 AS j, c_0_4 AS v FROM cov_row
  UNION ALL SELECT 1 AS i, 0 AS j, c_1_0 AS v FROM cov_row
  UNION ALL SELECT 1 AS i, 1 AS j, c_1_1 AS v FROM cov_row
  UNION ALL SELECT 1 AS i, 2 AS j, c_1_2 AS v FROM cov_row
  UNION ALL SELECT 1 AS i, 3 AS j, c_1_3 AS v FROM cov_row
  UNION ALL SELECT 1 AS i, 4 AS j, c_1_4 AS v FROM cov_row
  UNION ALL SELECT 2 AS i, 0 AS j, c_2_0 AS v FROM cov_row
  UNION ALL SELECT 2 AS i, 1 AS j, c_2_1 AS v FROM cov_row
  UNION ALL SELECT 2 AS i, 2 AS j, c_2_2 AS v FROM cov_row
  UNION ALL SELECT 2 AS i, 3 AS j, c_2_3 AS v FROM cov_row
  UNION ALL SELECT 2 AS i, 4 AS j, c_2_4 AS v FROM cov_row
  UNION ALL SELECT 3 AS i, 0 AS j, c_3_0 AS v FROM cov_row
  UNION ALL SELECT 3 AS i, 1 AS j, c_3_1 AS v FROM cov_row
  UNION ALL SELECT 3 AS i, 2 AS j, c_3_2 AS v FROM cov_row
  UNION ALL SELECT 3 AS i, 3 AS j, c_3_3 AS v FROM cov_row
  UNION ALL SELECT 3 AS i, 4 AS j, c_3_4 AS v FROM cov_row
  UNION ALL SELECT 4 AS i, 0 AS j, c_4_0 AS v FROM cov_row
  UNION ALL SELECT 4 AS i, 1 AS j, c_4_1 AS v FROM cov_row
  UNION ALL SELECT 4 AS i, 2 AS j, c_4_2 AS v FROM cov_row
  UNION ALL SELECT 4 AS i, 3 AS j, c_4_3 AS v FROM cov_row
  UNION ALL SELECT 4 AS i, 4 AS j, c_4_4 AS v FROM cov_row),
p1_0 AS (SELECT i, j, v FROM d0),
q1_1 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_0 a JOIN p1_0 b ON a.j = b.i GROUP BY a.i, b.j),
p1_1 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_1), 0) AS v FROM q1_1),
q1_2 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_1 a JOIN p1_1 b ON a.j = b.i GROUP BY a.i, b.j),
p1_2 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_2), 0) AS v FROM q1_2),
q1_3 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_2 a JOIN p1_2 b ON a.j = b.i GROUP BY a.i, b.j),
p1_3 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_3), 0) AS v FROM q1_3),
q1_4 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_3 a JOIN p1_3 b ON a.j = b.i GROUP BY a.i, b.j),
p1_4 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_4), 0) AS v FROM q1_4),
q1_5 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_4 a JOIN p1_4 b ON a.j = b.i GROUP BY a.i, b.j),
p1_5 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_5), 0) AS v FROM q1_5),
q1_6 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_5 a JOIN p1_5 b ON a.j = b.i GROUP BY a.i, b.j),
p1_6 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_6), 0) AS v FROM q1_6),
q1_7 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_6 a JOIN p1_6 b ON a.j = b.i GROUP BY a.i, b.j),
p1_7 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_7), 0) AS v FROM q1_7),
q1_8 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_7 a JOIN p1_7 b ON a.j = b.i GROUP BY a.i, b.j),
p1_8 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_8), 0) AS v FROM q1_8),
q1_9 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_8 a JOIN p1_8 b ON a.j = b.i GROUP BY a.i, b.j),
p1_9 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_9), 0) AS v FROM q1_9),
q1_10 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_9 a JOIN p1_9 b ON a.j = b.i GROUP BY a.i, b.j),
p1_10 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_10), 0) AS v FROM q1_10),
q1_11 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_10 a JOIN p1_10 b ON a.j = b.i GROUP BY a.i, b.j),
p1_11 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_11), 0) AS v FROM q1_11),
q1_12 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_11 a JOIN p1_11 b ON a.j = b.i GROUP BY a.i, b.j),
p1_12 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_12), 0) AS v FROM q1_12),
q1_13 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_12 a JOIN p1_12 b ON a.j = b.i GROUP BY a.i, b.j),
p1_13 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_13), 0) AS v FROM q1_13),
q1_14 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p1_13 a JOIN p1_13 b ON a.j = b.i GROUP BY a.i, b.j),
p1_14 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q1_14), 0) AS v FROM q1_14),
piv1 AS (SELECT i AS jstar FROM p1_14 WHERE i = j ORDER BY v DESC, i LIMIT 1),
raw1 AS (SELECT p.i, p.v FROM p1_14 p, piv1 WHERE p.j = piv1.jstar),
unit1 AS (SELECT i, v / sqrt((SELECT sum(v * v) FROM raw1)) AS v FROM raw1),
lead1 AS (SELECT i AS li, v AS lv FROM unit1 ORDER BY round(abs(v), 9) DESC, i LIMIT 1),
v1 AS (SELECT i, CASE WHEN lead1.lv < 0 THEN -v ELSE v END AS v FROM unit1, lead1),
lam1 AS (SELECT sum(a.v * d.v * b.v) AS lam FROM v1 a JOIN d0 d ON d.i = a.i JOIN v1 b ON b.i = d.j),
d1 AS (SELECT d.i, d.j, d.v - l.lam * a.v * b.v AS v FROM d0 d JOIN v1 a ON a.i = d.i JOIN v1 b ON b.i = d.j CROSS JOIN lam1 l),
p2_0 AS (SELECT i, j, v FROM d1),
q2_1 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_0 a JOIN p2_0 b ON a.j = b.i GROUP BY a.i, b.j),
p2_1 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_1), 0) AS v FROM q2_1),
q2_2 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_1 a JOIN p2_1 b ON a.j = b.i GROUP BY a.i, b.j),
p2_2 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_2), 0) AS v FROM q2_2),
q2_3 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_2 a JOIN p2_2 b ON a.j = b.i GROUP BY a.i, b.j),
p2_3 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_3), 0) AS v FROM q2_3),
q2_4 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_3 a JOIN p2_3 b ON a.j = b.i GROUP BY a.i, b.j),
p2_4 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_4), 0) AS v FROM q2_4),
q2_5 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_4 a JOIN p2_4 b ON a.j = b.i GROUP BY a.i, b.j),
p2_5 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_5), 0) AS v FROM q2_5),
q2_6 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_5 a JOIN p2_5 b ON a.j = b.i GROUP BY a.i, b.j),
p2_6 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_6), 0) AS v FROM q2_6),
q2_7 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_6 a JOIN p2_6 b ON a.j = b.i GROUP BY a.i, b.j),
p2_7 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_7), 0) AS v FROM q2_7),
q2_8 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_7 a JOIN p2_7 b ON a.j = b.i GROUP BY a.i, b.j),
p2_8 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_8), 0) AS v FROM q2_8),
q2_9 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_8 a JOIN p2_8 b ON a.j = b.i GROUP BY a.i, b.j),
p2_9 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_9), 0) AS v FROM q2_9),
q2_10 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_9 a JOIN p2_9 b ON a.j = b.i GROUP BY a.i, b.j),
p2_10 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_10), 0) AS v FROM q2_10),
q2_11 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_10 a JOIN p2_10 b ON a.j = b.i GROUP BY a.i, b.j),
p2_11 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_11), 0) AS v FROM q2_11),
q2_12 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_11 a JOIN p2_11 b ON a.j = b.i GROUP BY a.i, b.j),
p2_12 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_12), 0) AS v FROM q2_12),
q2_13 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_12 a JOIN p2_12 b ON a.j = b.i GROUP BY a.i, b.j),
p2_13 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_13), 0) AS v FROM q2_13),
q2_14 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p2_13 a JOIN p2_13 b ON a.j = b.i GROUP BY a.i, b.j),
p2_14 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q2_14), 0) AS v FROM q2_14),
piv2 AS (SELECT i AS jstar FROM p2_14 WHERE i = j ORDER BY v DESC, i LIMIT 1),
raw2 AS (SELECT p.i, p.v FROM p2_14 p, piv2 WHERE p.j = piv2.jstar),
unit2 AS (SELECT i, v / sqrt((SELECT sum(v * v) FROM raw2)) AS v FROM raw2),
lead2 AS (SELECT i AS li, v AS lv FROM unit2 ORDER BY round(abs(v), 9) DESC, i LIMIT 1),
v2 AS (SELECT i, CASE WHEN lead2.lv < 0 THEN -v ELSE v END AS v FROM unit2, lead2),
lam2 AS (SELECT sum(a.v * d.v * b.v) AS lam FROM v2 a JOIN d1 d ON d.i = a.i JOIN v2 b ON b.i = d.j),
d2 AS (SELECT d.i, d.j, d.v - l.lam * a.v * b.v AS v FROM d1 d JOIN v2 a ON a.i = d.i JOIN v2 b ON b.i = d.j CROSS JOIN lam2 l),
p3_0 AS (SELECT i, j, v FROM d2),
q3_1 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_0 a JOIN p3_0 b ON a.j = b.i GROUP BY a.i, b.j),
p3_1 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_1), 0) AS v FROM q3_1),
q3_2 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_1 a JOIN p3_1 b ON a.j = b.i GROUP BY a.i, b.j),
p3_2 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_2), 0) AS v FROM q3_2),
q3_3 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_2 a JOIN p3_2 b ON a.j = b.i GROUP BY a.i, b.j),
p3_3 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_3), 0) AS v FROM q3_3),
q3_4 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_3 a JOIN p3_3 b ON a.j = b.i GROUP BY a.i, b.j),
p3_4 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_4), 0) AS v FROM q3_4),
q3_5 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_4 a JOIN p3_4 b ON a.j = b.i GROUP BY a.i, b.j),
p3_5 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_5), 0) AS v FROM q3_5),
q3_6 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_5 a JOIN p3_5 b ON a.j = b.i GROUP BY a.i, b.j),
p3_6 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_6), 0) AS v FROM q3_6),
q3_7 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_6 a JOIN p3_6 b ON a.j = b.i GROUP BY a.i, b.j),
p3_7 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_7), 0) AS v FROM q3_7),
q3_8 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_7 a JOIN p3_7 b ON a.j = b.i GROUP BY a.i, b.j),
p3_8 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_8), 0) AS v FROM q3_8),
q3_9 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_8 a JOIN p3_8 b ON a.j = b.i GROUP BY a.i, b.j),
p3_9 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_9), 0) AS v FROM q3_9),
q3_10 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_9 a JOIN p3_9 b ON a.j = b.i GROUP BY a.i, b.j),
p3_10 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_10), 0) AS v FROM q3_10),
q3_11 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_10 a JOIN p3_10 b ON a.j = b.i GROUP BY a.i, b.j),
p3_11 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_11), 0) AS v FROM q3_11),
q3_12 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_11 a JOIN p3_11 b ON a.j = b.i GROUP BY a.i, b.j),
p3_12 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_12), 0) AS v FROM q3_12),
q3_13 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_12 a JOIN p3_12 b ON a.j = b.i GROUP BY a.i, b.j),
p3_13 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_13), 0) AS v FROM q3_13),
q3_14 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p3_13 a JOIN p3_13 b ON a.j = b.i GROUP BY a.i, b.j),
p3_14 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q3_14), 0) AS v FROM q3_14),
piv3 AS (SELECT i AS jstar FROM p3_14 WHERE i = j ORDER BY v DESC, i LIMIT 1),
raw3 AS (SELECT p.i, p.v FROM p3_14 p, piv3 WHERE p.j = piv3.jstar),
unit3 AS (SELECT i, v / sqrt((SELECT sum(v * v) FROM raw3)) AS v FROM raw3),
lead3 AS (SELECT i AS li, v AS lv FROM unit3 ORDER BY round(abs(v), 9) DESC, i LIMIT 1),
v3 AS (SELECT i, CASE WHEN lead3.lv < 0 THEN -v ELSE v END AS v FROM unit3, lead3),
lam3 AS (SELECT sum(a.v * d.v * b.v) AS lam FROM v3 a JOIN d2 d ON d.i = a.i JOIN v3 b ON b.i = d.j),
d3 AS (SELECT d.i, d.j, d.v - l.lam * a.v * b.v AS v FROM d2 d JOIN v3 a ON a.i = d.i JOIN v3 b ON b.i = d.j CROSS JOIN lam3 l),
p4_0 AS (SELECT i, j, v FROM d3),
q4_1 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_0 a JOIN p4_0 b ON a.j = b.i GROUP BY a.i, b.j),
p4_1 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_1), 0) AS v FROM q4_1),
q4_2 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_1 a JOIN p4_1 b ON a.j = b.i GROUP BY a.i, b.j),
p4_2 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_2), 0) AS v FROM q4_2),
q4_3 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_2 a JOIN p4_2 b ON a.j = b.i GROUP BY a.i, b.j),
p4_3 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_3), 0) AS v FROM q4_3),
q4_4 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_3 a JOIN p4_3 b ON a.j = b.i GROUP BY a.i, b.j),
p4_4 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_4), 0) AS v FROM q4_4),
q4_5 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_4 a JOIN p4_4 b ON a.j = b.i GROUP BY a.i, b.j),
p4_5 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_5), 0) AS v FROM q4_5),
q4_6 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_5 a JOIN p4_5 b ON a.j = b.i GROUP BY a.i, b.j),
p4_6 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_6), 0) AS v FROM q4_6),
q4_7 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_6 a JOIN p4_6 b ON a.j = b.i GROUP BY a.i, b.j),
p4_7 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_7), 0) AS v FROM q4_7),
q4_8 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_7 a JOIN p4_7 b ON a.j = b.i GROUP BY a.i, b.j),
p4_8 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_8), 0) AS v FROM q4_8),
q4_9 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_8 a JOIN p4_8 b ON a.j = b.i GROUP BY a.i, b.j),
p4_9 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_9), 0) AS v FROM q4_9),
q4_10 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_9 a JOIN p4_9 b ON a.j = b.i GROUP BY a.i, b.j),
p4_10 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_10), 0) AS v FROM q4_10),
q4_11 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_10 a JOIN p4_10 b ON a.j = b.i GROUP BY a.i, b.j),
p4_11 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_11), 0) AS v FROM q4_11),
q4_12 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_11 a JOIN p4_11 b ON a.j = b.i GROUP BY a.i, b.j),
p4_12 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_12), 0) AS v FROM q4_12),
q4_13 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_12 a JOIN p4_12 b ON a.j = b.i GROUP BY a.i, b.j),
p4_13 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_13), 0) AS v FROM q4_13),
q4_14 AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM p4_13 a JOIN p4_13 b ON a.j = b.i GROUP BY a.i, b.j),
p4_14 AS (SELECT i, j, v / nullif((SELECT max(abs(v)) FROM q4_14), 0) AS v FROM q4_14),
piv4 AS (SELECT i AS jstar FROM p4_14 WHERE i = j ORDER BY v DESC, i LIMIT 1),
raw4 AS (SELECT p.i, p.v FROM p4_14 p, piv4 WHERE p.j = piv4.jstar),
unit4 AS (SELECT i, v / sqrt((SELECT sum(v * v) FROM raw4)) AS v FROM raw4),
lead4 AS (SELECT i AS li, v AS lv FROM unit4 ORDER BY round(abs(v), 9) DESC, i LIMIT 1),
v4 AS (SELECT i, CASE WHEN lead4.lv < 0 THEN -v ELSE v END AS v FROM unit4, lead4),
lam4 AS (SELECT sum(a.v * d.v * b.v) AS lam FROM v4 a JOIN d3 d ON d.i = a.i JOIN v4 b ON b.i = d.j),
d4 AS (SELECT d.i, d.j, d.v - l.lam * a.v * b.v AS v FROM d3 d JOIN v4 a ON a.i = d.i JOIN v4 b ON b.i = d.j CROSS JOIN lam4 l),
trace AS (SELECT sum(v) AS t FROM d0 WHERE i = j),
lam5 AS (SELECT t - (SELECT lam FROM lam1) - (SELECT lam FROM lam2) - (SELECT lam FROM lam3) - (SELECT lam FROM lam4) AS lam FROM trace),
loadings AS (SELECT a.i, a.v AS pc1, b.v AS pc2 FROM v1 a JOIN v2 b ON a.i = b.i),
lw AS (SELECT max(CASE WHEN i = 0 THEN pc1 END) AS a0, max(CASE WHEN i = 0 THEN pc2 END) AS b0, max(CASE WHEN i = 1 THEN pc1 END) AS a1, max(CASE WHEN i = 1 THEN pc2 END) AS b1, max(CASE WHEN i = 2 THEN pc1 END) AS a2, max(CASE WHEN i = 2 THEN pc2 END) AS b2, max(CASE WHEN i = 3 THEN pc1 END) AS a3, max(CASE WHEN i = 3 THEN pc2 END) AS b3, max(CASE WHEN i = 4 THEN pc1 END) AS a4, max(CASE WHEN i = 4 THEN pc2 END) AS b4 FROM loadings),
lams AS (SELECT 1 AS component, lam FROM lam1 UNION ALL SELECT 2, lam FROM lam2 UNION ALL SELECT 3, lam FROM lam3 UNION ALL SELECT 4, lam FROM lam4 UNION ALL SELECT 5, lam FROM lam5)
SELECT CAST(component AS INTEGER) AS component, lam AS eigenvalue, lam / (SELECT t FROM trace) AS share FROM lams
