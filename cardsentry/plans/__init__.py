"""Whole jobs that read a folder of tables, as a data team schedules them."""
