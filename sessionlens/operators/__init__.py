"""DataFrame-to-DataFrame operators over actions, sessions, tasks and records."""
