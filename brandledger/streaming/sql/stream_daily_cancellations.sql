-- uses: daily_cancellations
FROM daily_cancellations
