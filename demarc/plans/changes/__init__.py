"""Jobs that apply change feeds to stored registers and boundaries."""
