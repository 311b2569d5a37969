-- uses: warehouse_incremental_run
SELECT * FROM warehouse_incremental_run
