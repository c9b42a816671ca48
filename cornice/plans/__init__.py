"""Jobs over a corpus folder: staging, loads, warehouse queries and maintenance."""
