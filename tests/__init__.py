"""Tests for the library. Generated sample tables are read from the folder in TEST_DATA_DIR."""
