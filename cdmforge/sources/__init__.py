"""Reading raw feeds and reading/writing the tables of a release."""
