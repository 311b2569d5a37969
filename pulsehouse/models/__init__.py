"""Statistical models fitted on the cluster. Only parameters of bounded size are collected to the driver."""
