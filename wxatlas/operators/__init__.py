"""DataFrame -> DataFrame transforms.  Each is lazy and composes into one Catalyst plan."""
