"""DataFrame -> DataFrame transforms, shared by batch loads and streams."""
