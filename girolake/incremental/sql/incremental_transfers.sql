SELECT * FROM delivered_fct_transfers
