"""What jobs need from the cluster: a shared work folder, small metadata files and concurrent actions."""
