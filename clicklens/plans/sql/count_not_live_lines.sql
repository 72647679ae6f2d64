SELECT CAST(count(*) AS BIGINT) AS lines FROM article_lines WHERE contains(line, 'nordavis/404')
