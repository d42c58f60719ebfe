"""DataFrame operators for any star schema declared with a :class:`~atlasmill.spec.StarSpec`."""
