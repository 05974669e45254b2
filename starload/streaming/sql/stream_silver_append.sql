${loads/silver_refresh}
