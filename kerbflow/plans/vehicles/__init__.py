"""Vehicle history, license plate and co-occurrence reports."""
