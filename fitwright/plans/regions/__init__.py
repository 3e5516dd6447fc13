"""World region classification for the happiness survey data."""
