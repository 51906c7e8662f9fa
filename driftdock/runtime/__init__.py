"""What the jobs need from the cluster: a session, shared folders, checkpoints and retries."""
