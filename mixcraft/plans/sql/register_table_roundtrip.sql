select * from media_panel
