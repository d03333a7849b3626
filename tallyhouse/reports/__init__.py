"""The standard management reports over the star schema."""
