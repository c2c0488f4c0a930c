-- After all change files are folded in, the incremental history equals the batch history.
SELECT * FROM ({{order_history}}) h
