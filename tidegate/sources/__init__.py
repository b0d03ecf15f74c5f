"""Raw record readers and the registry that jobs use to look them up by name."""
