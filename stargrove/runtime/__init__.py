"""What every job needs of the cluster: a session, shared storage and safe small transfers."""
