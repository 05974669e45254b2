"""Generic DataFrame transformations, independent of the car sales domain and of table storage."""
