SELECT symbol, list_sort(list(quantity))[(99 * count(*) + 99) // 100] AS q99
FROM trades
WHERE quantity IS NOT NULL
GROUP BY symbol
