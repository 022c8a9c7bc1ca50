SELECT * FROM partb_landed
