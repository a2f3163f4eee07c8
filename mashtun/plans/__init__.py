"""Jobs that read and write a lake. Each can be run again after a failure."""
