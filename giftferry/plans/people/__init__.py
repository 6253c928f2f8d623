"""Staff users, person and organization accounts, households and family relations."""
