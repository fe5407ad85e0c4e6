"""Readers and writers: landed API pages, the record tables and the storage layers."""
