-- Every stored order row and column.
SELECT * FROM purchase_orders
