"""What every job needs from the cluster: a session, settings, shared files and threads."""
