"""What everything else runs on: the session, shared scratch space, folders and Python on the executors."""
