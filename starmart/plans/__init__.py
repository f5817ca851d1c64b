"""The warehouse build, its checks, and the reports and analyses over it."""
