SELECT run_id, strftime(make_timestamp(epoch_us(loaded_at)), '%Y%m') AS load_month FROM runs
