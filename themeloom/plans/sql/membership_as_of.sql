SELECT * FROM membership_log WHERE event_date <= DATE '2023-12-31'
