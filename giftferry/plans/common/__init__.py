"""Legacy entities and target records shared by all migration domains."""
