"""Education and employment."""
