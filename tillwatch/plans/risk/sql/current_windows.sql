WITH scored AS $current_payments SELECT * FROM $sliding_measures
