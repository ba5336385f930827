"""SQL plans over named views: the click table and its windowed queries."""
