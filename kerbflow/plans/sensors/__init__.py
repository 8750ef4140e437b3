"""Reports on parking spaces and sensor health."""
