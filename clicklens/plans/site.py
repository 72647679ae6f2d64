"""The site the jobs are configured for, and the parameters of its reports."""

# Host of the site's own pages: a referrer containing it is internal traffic.
SITE_HOST = "www.nordavis.example"
# Section of articles that are not live yet.
NOT_LIVE_SECTION = "nordavis/404"

# Report parameters (UTC epoch seconds).
PUBLISHED_FROM = 1704844800      # 2024-01-10 00:00:00
PUBLISHED_UNTIL = 1705708800     # 2024-01-20 00:00:00
VIEWS_FROM = 1705276800          # 2024-01-15 00:00:00
VIEWS_UNTIL = 1705708800         # 2024-01-20 00:00:00
DAYPART_DAY = 1705276800         # 2024-01-15
REACH_YEAR = 2024
TOP_REFERRER_MIN_CLICKS = 30000
FACEBOOK_PATTERN = "%facebook.%"
REPEAT_MIN_VIEWS = 2
CO_READ_MIN_SESSIONS = 20
TOP_ARTICLES = 100
TOP_ARTICLES_PER_SECTION = 10
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17
MAP_FIT_BEFORE = 1704067200      # 2024-01-01: fit the map on earlier clicks
SEGMENTS = 4
