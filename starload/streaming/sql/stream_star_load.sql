${loads/warehouse_restart}
