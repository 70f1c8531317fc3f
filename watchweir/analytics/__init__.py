"""DataFrame transformations for analyzing security events and business records."""
