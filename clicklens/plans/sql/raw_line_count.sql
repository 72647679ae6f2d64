SELECT count(*) AS lines FROM click_lines
