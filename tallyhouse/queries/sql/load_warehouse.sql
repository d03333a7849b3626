SELECT * FROM refresh_warehouse
