SELECT last_day(make_date(2023, month, 1)) AS month_end FROM range(1, 13) AS months(month)
