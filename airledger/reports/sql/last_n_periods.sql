-- uses: weekly_spend
SELECT * FROM weekly_spend ORDER BY calendar_week DESC LIMIT 13
