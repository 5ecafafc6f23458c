-- uses: sell_through_since
FROM sell_through_since
